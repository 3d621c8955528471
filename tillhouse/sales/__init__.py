"""Sales: orders, order lines and products, with the facts and reports built on them."""
