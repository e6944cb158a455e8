CASE WHEN NOT isnan({{number}}) THEN {{number}} END
