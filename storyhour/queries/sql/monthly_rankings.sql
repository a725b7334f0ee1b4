WITH judged AS $scores_with_awards SELECT * FROM $ranked
