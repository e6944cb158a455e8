CASE WHEN {{stripped}} NOT IN ('', 'nan', 'None') THEN {{stripped}} END
