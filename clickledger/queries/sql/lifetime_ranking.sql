SELECT *, row_number() OVER (PARTITION BY program_id ORDER BY igmb DESC, publisher_id NULLS FIRST)::INT AS rk
FROM ${lifetime_values}
