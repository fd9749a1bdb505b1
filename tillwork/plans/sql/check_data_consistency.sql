FROM {{evaluate_checks}} WHERE check_category = 'Data Consistency'
