SELECT * EXCLUDE (run) FROM final_runs WHERE run = 'first_quarter'
