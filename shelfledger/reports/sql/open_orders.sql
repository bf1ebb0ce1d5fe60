SELECT * FROM purchase_lines
WHERE ordered_on <= DATE '2025-01-31' AND (received_on IS NULL OR received_on > DATE '2025-01-31')
