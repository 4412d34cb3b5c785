WITH baskets AS (
    SELECT request_id, customer_id, received_at,
           list_sort(list_transform(items, lambda i: coalesce(i.product_id::VARCHAR, '?') || ' ' ||
                                                coalesce(i.quantity::VARCHAR, '?'))) AS basket
    FROM order_requests
    WHERE customer_id <> 0 AND len(items) > 0
)
SELECT later.request_id, later.customer_id, max(earlier.request_id) AS resent_of
FROM baskets AS later
JOIN baskets AS earlier
  ON earlier.customer_id = later.customer_id AND earlier.basket = later.basket
 AND earlier.request_id < later.request_id
 AND earlier.received_at BETWEEN later.received_at - INTERVAL 1 DAY AND later.received_at + INTERVAL 1 DAY
GROUP BY later.request_id, later.customer_id
