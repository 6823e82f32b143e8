"""Reports on clean orders: sales, trends, products, customers and fulfilment."""
