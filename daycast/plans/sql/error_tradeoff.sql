SELECT fp, max(tp) OVER () - tp AS fn, threshold, fpr, fn / nullif(max(tp) OVER (), 0) AS fnr
FROM roc_curve
WHERE split = 'val'
QUALIFY threshold BETWEEN 0 AND 0.0008
