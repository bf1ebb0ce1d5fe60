WITH cells AS (
    SELECT folder,
           unnest(['itemcode', 'whscode', 'validfor', 'recorddate',
                   'onhand', 'iscommited', 'onorder', 'avgprice']) AS column_name,
           unnest([itemcode, whscode, validfor, CAST(recorddate AS VARCHAR)]) AS words,
           unnest([NULL, NULL, NULL, NULL, onhand, iscommited, onorder, avgprice]) AS figure
    FROM stock_history
)
SELECT folder, column_name, count(*) AS row_count,
       count(*) FILTER (words IS NULL AND figure IS NULL) AS null_count,
       count(*) FILTER (isnan(figure)) AS nan_count,
       count(DISTINCT (words, figure)) AS distinct_values
FROM cells
GROUP BY ALL
