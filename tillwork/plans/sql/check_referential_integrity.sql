FROM {{evaluate_checks}} WHERE check_category = 'Referential Integrity'
