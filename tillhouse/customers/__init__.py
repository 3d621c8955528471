"""Customers: cleaning, the customer dimension, cohort reports, landed exports and identity resolution."""
