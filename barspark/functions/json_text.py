"""SQL expressions that parse a JSON object into its members without re-serialising it.

``from_json`` would lose the difference between ``"1"`` and ``1``, or rewrite ``1.50`` as ``1.5``.
"""

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++|[\[\]{{}},]'
_MEMBER_PATTERN = rf"(?s)\A\s*({_STRING_PATTERN})\s*:\s*(.*\S)\s*\z"


def split_members(json_object: str) -> str:
    """Return SQL that splits a valid JSON object into an array of its top-level ``"name":value`` strings."""
    tokens = f"regexp_extract_all({json_object}, r'{_TOKEN_PATTERN}', 0)"
    initial_state = (
        "named_struct('depth', 0, 'text', '', 'done', CAST(array() AS ARRAY<STRING>))"
    )
    merge_func = """(s, piece) -> CASE
        WHEN s.depth = 0 THEN named_struct('depth', int(piece = '{'), 'text', '', 'done', s.done)
        WHEN s.depth = 1 AND piece IN (',', '}')
            THEN named_struct('depth', 1, 'text', '', 'done', concat(s.done, array(s.text)))
        ELSE named_struct(
            'depth', s.depth + int(piece IN ('{', '[')) - int(piece IN ('}', ']')),
            'text', concat(s.text, piece),
            'done', s.done) END"""
    return f"filter(aggregate({tokens}, {initial_state}, {merge_func}).done, text -> contains(text, ':'))"


def member_name(member: str) -> str:
    """Return SQL that extracts a member's name, decoding it only if the member contains escape sequences."""
    decoded = unquote_json(f"regexp_extract({member}, r'{_MEMBER_PATTERN}', 1)")
    return rf"""IF(contains({member}, '\\'), {decoded}, split_part({member}, '"', 2))"""


def member_json(member: str) -> str:
    return f"regexp_extract({member}, r'{_MEMBER_PATTERN}', 2)"


def unquote_json(json_value: str) -> str:
    """Return SQL that decodes a JSON string, maps JSON null to SQL null, and leaves other values unchanged."""
    return f"""IF(startswith({json_value}, '"'), string(parse_json({json_value})), nullif({json_value}, 'null'))"""
