-- Every row and column of the live order table.
SELECT * FROM src_orders
