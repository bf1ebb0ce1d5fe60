SELECT itemcode AS ItemCode, whscode AS WhsCode, onhand AS OnHand, iscommited AS IsCommited,
       onorder AS OnOrder, avgprice AS AvgPrice, validfor AS ValidFor, recorddate AS RecordDate
FROM stock_history
