first({{detail}} ORDER BY row_ord) FILTER (WHERE {{detail}} IS NOT NULL)
