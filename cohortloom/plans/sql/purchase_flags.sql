-- uses: prepare_sales
SELECT upload_seq, row_seq, order_id, first_order_id, is_first_purchase, is_repeat_purchase FROM prepare_sales
