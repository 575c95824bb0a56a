SELECT count(click_nb) AS n, avg(click_nb) AS mean, stddev_samp(click_nb) AS stddev,
       CAST(min(click_nb) AS DOUBLE) AS min,
       quantile_cont(click_nb, 0.25) AS q25, quantile_cont(click_nb, 0.5) AS q50, quantile_cont(click_nb, 0.75) AS q75,
       CAST(max(click_nb) AS DOUBLE) AS max
FROM ad_events WHERE click = 1 AND click_nb IS NOT NULL
