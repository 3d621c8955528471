"""Inventory: suppliers, the stock ledger, stock counts, and the reports and plans built on them."""
