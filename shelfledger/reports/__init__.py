"""Business reports on stock levels, sales and purchasing."""
