WITH worded AS (
    SELECT is_item, id, text,
           regexp_replace(lower(text), '[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}]',
                          ' \0 ', 'g') AS spaced,
           regexp_extract_all(spaced, '[\pL\pN\pM]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY is_item, id, version) AS size
    FROM (SELECT DISTINCT is_item, id, version, {{five_word_shingles}} AS shingle
          FROM (SELECT is_item, id, md5(text) AS version, words FROM worded WHERE len(words) > 0))
), leaks AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.size AS containment
    FROM shingles doc JOIN shingles item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.version, item.size HAVING 100 * count(*) >= 75 * item.size
    UNION ALL
    SELECT doc.id, item.id, 1 FROM (FROM worded WHERE NOT is_item) doc, (FROM worded WHERE is_item AND len(words) BETWEEN 1 AND 4) item
    WHERE contains(' ' || array_to_string(doc.words, ' ') || ' ', ' ' || array_to_string(item.words, ' ') || ' ')
)
SELECT doc_id, count(leaks.containment) > 0 AS contaminated, list_sort(list_distinct(list(item_id))) AS item_ids,
       coalesce(max(leaks.containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
