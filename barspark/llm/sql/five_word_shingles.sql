concat_ws(' ',
    unnest(words[1 : greatest(len(words) - 4, 1)]), unnest(words[2 : greatest(len(words) - 3, 2)]),
    unnest(words[3 : greatest(len(words) - 2, 3)]), unnest(words[4 : greatest(len(words) - 1, 4)]), unnest(words[5 :]))
