"""Data quality reports on deliveries, rejected rows and rejection reasons."""
