SELECT run_id, status_label, created_text FROM run_list_export WHERE list_rank <= 50
