SELECT cart_id, item_id, 'ADD' AS action FROM item_added
UNION ALL
SELECT cart_id, item_id, 'REMOVE' FROM item_removed
