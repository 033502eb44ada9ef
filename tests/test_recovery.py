from lakeferry import restore_landing
from lakeferry.plans.sandbox import RestrictedStore
from tests.helpers import (
    as_dict,
    path,
    read_tree,
    sha256,
    table,
    url,
    write_tree,
)


def test_restore_is_idempotent_and_copies_only_verified_objects(spark, mirror, store):
    class ConnectionResetStore(RestrictedStore):
        def chunks(self, key):
            yield from super().chunks(key)
            if key == "k5":
                raise ConnectionResetError

    rows = [(n, path(n), f"k{n}", sha256(b"good").upper(), None) for n in range(1, 7)]
    mirror.publish_ledger.overwrite(table(spark, "publish_ledger", rows))
    for key in ("k1", "k2", "k3", "k5", "k6"):
        store.put(key, [b"bad" if key == "k3" else b"good"], None)
    write_tree(mirror.landing, {path(2): b"local"})
    requested_df = table(spark, "rel_path string", [(path(n),) for n in range(1, 6)])

    for first_file_result in ("restored", "present"):
        results_df = restore_landing(
            mirror, ConnectionResetStore(store.root), requested_df
        ).orderBy("rel_path")
        expected = [first_file_result, "present", "damaged", "lost", "failed"]
        assert [row.result for row in results_df.collect()] == expected
        assert read_tree(mirror.landing) == {path(1): b"good", path(2): b"local"}
        assert as_dict(mirror.landing_ledger.read(), "url", "checksum") == {
            url(1): sha256(b"good")
        }
    assert not read_tree(mirror.staging)
