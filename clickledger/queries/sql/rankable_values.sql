-- Real publishers' performance rows, with the value of both devices together.
SELECT *, coalesce(igmb_desktop, 0) + coalesce(igmb_mobile, 0) AS amount FROM ${attributed_performance}
