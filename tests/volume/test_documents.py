from linernotes.plans.export import Export
from linernotes.schemas import TRACKS
from linernotes.sinks import documents
from linernotes.sinks.store import create_scratch_store
from tests.cluster import count_shuffled_rows, stored_steps
from tests.compare import to_sorted_tuples
from tests.records import artist, create_dataset_df, track


def test_documents_are_not_shuffled_after_assembly(spark):
    tracks = [track(f"t{i}", "a", release_date=str(2000 + i % 2)) for i in range(40)]
    export = Export(
        create_dataset_df(spark, "raw_tracks", tracks),
        create_dataset_df(spark, "raw_artists", [artist("a", "pop")]),
    )
    catalogue = export.catalogue(*TRACKS.names[1:], all_artists=True)
    store = create_scratch_store(spark)
    with stored_steps(spark) as steps:
        documents.export_documents(documents.build_track_documents(catalogue), store)
    summaries = documents.summarize_documents(documents.read_documents(store))
    assert to_sorted_tuples(summaries.groupBy("release_year", "genres").count()) == [
        (2000, "pop", 20),
        (2001, "pop", 20),
    ]
    assert sum(count_shuffled_rows(step, "TrackName") for step in steps) == 40
