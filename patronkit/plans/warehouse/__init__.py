"""Warehouse refresh jobs: workbook loads, restatements and database extracts."""
