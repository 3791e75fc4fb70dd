-- Affiliate sales with their device class, and their two ids as one value that is null if either is.
SELECT *, trans_id || ':' || item_id AS sale_key, coalesce(device_type_id IN (2, 3), false) AS mobile
FROM ${affiliate_sales}
