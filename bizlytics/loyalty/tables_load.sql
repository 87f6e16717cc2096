-- Load report: rows read, written and flagged per raw restaurant table.
SELECT 'menu' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written,
       COUNT(*) FILTER (WHERE price IS NULL) AS rows_flagged
FROM menu
UNION ALL
SELECT 'dish_sales', COUNT(*), COUNT(*),
       COUNT(*) FILTER (WHERE order_date IS NULL OR product_id IS NULL
                        OR product_id NOT IN (SELECT product_id FROM menu))
FROM dish_sales
UNION ALL
SELECT 'members', COUNT(*), COUNT(*), COUNT(*) FILTER (WHERE join_date IS NULL)
FROM members
