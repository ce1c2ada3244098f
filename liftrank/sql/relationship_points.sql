-- Every point of the Raw cohort with the height of its lift's, metric's and sex's trend line.
SELECT p.Name, p.Sex, p.lift, p.metric, p.series, p.x, p.y, t.intercept + t.slope * p.x AS trend_y
FROM scatter_all_raw p LEFT JOIN trends_all_raw t ON p.lift = t.lift AND p.metric = t.metric AND p.Sex = t.sex
