FROM {{evaluate_checks}} WHERE check_category = 'Business Rules'
