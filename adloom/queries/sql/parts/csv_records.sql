-- Text at even places between quote marks is quoted. Separators outside are swapped for control characters.
[[nullif(nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), ''), '-') FOR cell IN string_split(line, chr(31))]
 FOR line IN string_split(array_to_string(
     [if(place % 2 = 0, piece, translate(piece, ',' || chr(10), chr(31) || chr(30))) FOR piece, place IN string_split($1, '"')],
     '"'), chr(30))
 IF line <> '']
