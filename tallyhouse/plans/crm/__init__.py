"""The CRM warehouse: loading, layout, data quality and sales reports."""
