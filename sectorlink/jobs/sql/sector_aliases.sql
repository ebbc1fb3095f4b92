SELECT * EXCLUDE (regra_atipica) FROM labelled_groups
