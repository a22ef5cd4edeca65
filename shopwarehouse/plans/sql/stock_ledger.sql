SELECT * FROM stock_ledger
