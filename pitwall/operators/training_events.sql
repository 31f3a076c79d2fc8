SELECT series, season, round, event_name, event_date FROM train_ev
