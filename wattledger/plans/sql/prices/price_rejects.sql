SELECT portfolio_id, row_id, column_id, global_plant_code, subplant_text, effective_date,
       price_text, if(subplant IS NULL, 'bad_subplant', 'bad_price') AS reason
FROM dated_price_cells ANTI JOIN price_schedule USING (portfolio_id, row_id, column_id)
