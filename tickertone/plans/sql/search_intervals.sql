SELECT interval_idx, DATE '2025-03-01' + 5 * interval_idx AS from_date, from_date + 5 AS to_date
FROM (SELECT unnest(range(6))::INT AS interval_idx)
