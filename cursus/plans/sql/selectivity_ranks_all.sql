SELECT programme_id, year, field, access_rate, selectivity_rank, n_ranked FROM ${ranked_admissions}
