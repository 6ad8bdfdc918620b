import pytest

from tests.oracle import assert_same, duck
from vinrich.plans import flow_queries as fq
from vinrich.sources.tables import lookup_log

CASES = [
    (fq.export_labeled, fq.EXPORT_LABELED_SQL),
    (fq.build_mapping, fq.BUILD_MAPPING_SQL),
    (fq.sample_map_label, fq.SAMPLE_MAP_LABEL_SQL),
    (fq.incremental_mapping_upsert, fq.INCREMENTAL_MAPPING_UPSERT_SQL),
    (fq.mapping_from_lookup_log, fq.MAPPING_FROM_LOOKUP_LOG_SQL),
    (fq.dedupe_mapping, fq.DEDUPE_MAPPING_SQL),
    (fq.dedupe_inspections, fq.DEDUPE_INSPECTIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_rejected_header_files_counts(spark, sf001):
    from vinrich.plans.landing_queries import REJECTED_HEADER_FILES_SQL

    assert_same(fq.rejected_header_files(spark, sf001), duck(sf001), REJECTED_HEADER_FILES_SQL)


def test_quarantine_matches_query(spark, sf001):
    from vinrich.plans.profile_queries import QUARANTINE_BAD_VINS_SQL

    assert_same(fq.quarantine_bad_vins(spark, sf001), duck(sf001), QUARANTINE_BAD_VINS_SQL)


def test_retry_resends_only_failed_latest(spark, sf001):
    out = {r.batch_id: r for r in fq.retry_failed_batches(spark, sf001).collect()}
    before = {r.batch_id for r in lookup_log(spark, sf001).select("batch_id").distinct().collect()}
    assert set(out) == set(before)
    assert all(r.final_ok for r in out.values())


def test_upsert_twice_changes_nothing(spark, sf001):
    from vinrich.operators.lookup import CatalogDecoder
    from vinrich.plans import flows
    from vinrich.sources.mapping_store import MappingStore
    from vinrich.sources.tables import decoder_catalog, engine_mapping, inspections
    from vinrich.workspace import new_folder

    store = MappingStore(spark, new_folder(spark, "store"))
    decoder = CatalogDecoder(decoder_catalog(spark, sf001))
    facts, initial = inspections(spark, sf001), engine_mapping(spark, sf001)
    first = sorted(flows.incremental_mapping_upsert(facts, store, decoder, initial).collect())
    versions = store.versions()
    second = sorted(flows.incremental_mapping_upsert(facts, store, decoder, initial).collect())
    assert first == second
    assert store.versions() == versions


def test_dedupe_mapping_is_idempotent(spark, sf001):
    from vinrich.operators.labeling import reduce_mapping

    once = fq.dedupe_mapping(spark, sf001)
    assert sorted(reduce_mapping(once).collect()) == sorted(once.collect())
    assert once.count() == once.select("vin_pattern").distinct().count()


def test_dedupe_stored_mapping_adds_a_version(spark, sf001):
    from vinrich.plans import flows
    from vinrich.sources.mapping_store import MappingStore
    from vinrich.sources.tables import engine_mapping
    from vinrich.workspace import new_folder

    store = MappingStore(spark, new_folder(spark, "store"))
    assert flows.dedupe_stored_mapping(store) is None
    store.write(engine_mapping(spark, sf001))
    reduced = flows.dedupe_stored_mapping(store)
    assert store.versions() == [1, 2]
    assert reduced.count() == reduced.select("vin_pattern").distinct().count()
    assert store.current(max_version=1).count() == engine_mapping(spark, sf001).count()
