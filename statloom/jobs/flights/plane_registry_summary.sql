SELECT (SELECT count(DISTINCT tailnum) FROM flights) AS n_flying,
       (SELECT count(DISTINCT tailnum) FROM planes) AS n_registered,
       (SELECT count(DISTINCT tailnum) FROM flights ANTI JOIN planes USING (tailnum)) AS n_unregistered,
       (SELECT count(*) FROM planes ANTI JOIN flights USING (tailnum)) AS n_idle
