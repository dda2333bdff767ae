-- uses: all_aliases
SELECT DISTINCT ticker, watched, array_to_string(words(alias), ' ') AS phrase FROM all_aliases WHERE phrase <> ''
