SELECT attribute, sum(observed)::BIGINT AS n,
       sum(pow(greatest(abs(observed - expected) - if(degrees_of_freedom = 1, 0.5, 0), 0), 2)
           / expected) AS chi2,
       degrees_of_freedom
FROM (SELECT *, ((count(DISTINCT level) OVER test - 1) * (count(DISTINCT label) OVER test - 1))::INT
                    AS degrees_of_freedom
      FROM {{expected_counts}} WINDOW test AS (PARTITION BY attribute))
GROUP BY attribute, degrees_of_freedom
