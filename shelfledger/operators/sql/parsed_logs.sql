SELECT *, as_number(onhand_text) AS OnHand, as_date(date_text) AS RecordDate
FROM (SELECT log_id, logged_at,
             replace(itemcode, ' ', '') AS ItemCode, replace(whscode, ' ', '') AS WhsCode,
             replace(onhand, ' ', '') AS onhand_text, replace(recorddate, ' ', '') AS date_text
      FROM stock_logs)
