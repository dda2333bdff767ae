WITH names AS (
    SELECT symbol, unnest(['long_name', 'short_name']) AS name_field, unnest([long_name, short_name]) AS name
    FROM companies
), split AS (
    SELECT symbol, name_field, trim(regexp_replace(name, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS clean_name,
           regexp_extract_all(split_part(clean_name, ',', 1), '[^ ]+') AS parts
    FROM names
)
SELECT symbol, name_field, clean_name,
       coalesce(array_to_string(parts[:list_max([
           place FOR place IN range(1, len(parts) + 1)
           IF trim(lower(parts[place]), '.')
               NOT IN ('inc', 'corp', 'corporation', 'co', 'ltd', 's.a', 'sa', 'plc', 'ag', 'nv')
       ])], ' '), '') AS base_name
FROM split
WHERE clean_name <> ''
