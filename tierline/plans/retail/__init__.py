"""Retail pipeline: builds customer history, an invoice fact table and sales reports from customer and invoice files."""
