-- uses: all_aliases
SELECT ticker, alias, row_number() OVER (PARTITION BY ticker ORDER BY alias)::INT AS alias_no
FROM all_aliases
WHERE watched
