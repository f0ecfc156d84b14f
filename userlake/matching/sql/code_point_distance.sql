-- The edit distance of the texts a and b in code points. DuckDB counts bytes, so each distinct
-- code point of the pair is first replaced by one ASCII character.
list_transform([list_distinct(string_split(a || b, ''))], lambda alphabet: levenshtein(
    if(a = '', '', array_to_string(list_transform(string_split(a, ''), lambda c: chr(list_position(alphabet, c))), '')),
    if(b = '', '', array_to_string(list_transform(string_split(b, ''), lambda c: chr(list_position(alphabet, c))), ''))
))[1]
