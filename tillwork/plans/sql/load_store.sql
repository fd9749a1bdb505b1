FROM {{load_summary}}
