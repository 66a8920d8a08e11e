-- Rows per table as stored.
SELECT 'veg_products' AS table_name, COUNT(*) AS rows FROM veg_products
UNION ALL SELECT 'pack_options', COUNT(*) FROM pack_options
UNION ALL SELECT 'agents', COUNT(*) FROM agents
UNION ALL SELECT 'app_users', COUNT(*) FROM app_users
UNION ALL SELECT 'market_orders', COUNT(*) FROM market_orders
UNION ALL SELECT 'market_order_lines', COUNT(*) FROM market_order_lines
UNION ALL SELECT 'farmer_listings', COUNT(*) FROM farmer_listings
UNION ALL SELECT 'agent_assignments', COUNT(*) FROM agent_assignments
UNION ALL SELECT 'agent_pings', COUNT(*) FROM agent_pings
UNION ALL SELECT 'stock_batches', COUNT(*) FROM stock_batches
UNION ALL SELECT 'expenses', COUNT(*) FROM expenses
UNION ALL SELECT 'app_requests', COUNT(*) FROM app_requests
