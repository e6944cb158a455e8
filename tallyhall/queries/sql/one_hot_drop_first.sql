SELECT feature_no, concat_ws('_', source_column, category) AS feature, source_column, category,
       count(*) FILTER (WHERE x != 0) AS nonzero_rows
FROM {{encoded_cells}} GROUP BY ALL
