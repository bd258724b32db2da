from venuelens.plans import jobs
from venuelens.sources.runtables import RunTables


def test_neither_replies_nor_older_sightings_are_stored(spark, sf_small, monkeypatch):
    stored, store = [], RunTables.store

    def noted(self, df):
        stored.append(store(self, df))
        return stored[-1]

    monkeypatch.setattr(RunTables, "store", noted)
    jobs.saved_search_alerts(spark, sf_small)
    assert not any({"body", "parsed", "payload"} & set(df.columns) for df in stored)
    newest = [df for df in stored if df.columns == jobs.RAW_COLUMNS]
    assert len(newest) == 2 and all(df.count() == df.select("id").distinct().count() > 0 for df in newest)
