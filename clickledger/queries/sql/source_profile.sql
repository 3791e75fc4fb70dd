WITH profiled AS (
    SELECT source, unnest(['program_id', 'publisher_id', 'date']) AS kind
    FROM unnest(['sale_transactions', 'earnings', 'affiliate_clicks', 'performance']) AS sources(source)
),
counts AS (
    SELECT source, 'program_id' AS kind, program_id AS position, program_id::VARCHAR AS text, count(*) AS n
    FROM ${all_facts} GROUP BY ALL
    UNION ALL
    SELECT source, 'publisher_id', publisher_id, publisher_id::VARCHAR, count(*) FROM ${all_facts} GROUP BY ALL
    UNION ALL
    SELECT source, 'date', trans_dt - DATE '1970-01-01', trans_dt::VARCHAR, count(*) FROM ${all_facts} GROUP BY ALL
)
SELECT source,
       CASE WHEN kind <> 'date' THEN kind WHEN source = 'affiliate_clicks' THEN 'click_dt' ELSE 'trans_dt' END
           AS column_name,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       count(text) AS distinct_values,
       first(text ORDER BY n DESC, position) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM profiled LEFT JOIN counts USING (source, kind)
GROUP BY source, kind
