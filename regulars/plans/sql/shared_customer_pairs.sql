SELECT *, shared_cnt / union_cnt AS similarity FROM shared_sets
