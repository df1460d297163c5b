SELECT *, ifnull(stated_factor::DOUBLE,
                 if(new_quantity != 0 AND old_quantity != 0, new_quantity / old_quantity, NULL))
          AS split_factor
FROM typed_splits
