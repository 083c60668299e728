SELECT cart_id, count(*) AS items_in_cart
FROM item_added
GROUP BY cart_id
