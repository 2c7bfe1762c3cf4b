-- uses: dept_profile
SELECT first(dept ORDER BY mean_price DESC, dept) AS dearest_dept,
       first(dept ORDER BY mean_price, dept) AS cheapest_dept,
       first(dept ORDER BY cv_pct DESC, dept) FILTER (cv_pct IS NOT NULL) AS most_volatile_dept,
       count(*) AS n_depts
FROM dept_profile
