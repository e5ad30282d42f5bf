"""Loading from folders, across runs and stops, and past odd input, with answers worked out by hand."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from railbird.operators import feed as FD
from railbird.operators import tournaments as T
from railbird.plans import capture, loads
from railbird.schemas import read_table
from railbird.sources import archive as A
from railbird.sources import manifest as M
from railbird.sources import packets as P
from tests.worked_hands import hand_text


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The smallest tables, each saved as a folder of several part files."""
    own = tempfile.mkdtemp(prefix="railbird-folders-")
    for name in ("archive_files", "feed_packets", "rakeless_tables", "load_manifest"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(3).write.parquet(f"{own}/{name}.parquet")
    return own


def test_streams_read_tables_saved_as_folders(spark, folder_tables, small_tables):
    hands = capture.capture_ring_hands(spark, folder_tables)
    batch = capture.assemble_hands(spark, small_tables)
    assert hands.count() == batch.count() > 0
    assert _rows(loads.continuous_ring_load(spark, folder_tables)) == _rows(loads.rebuild_warehouse(spark, small_tables))


def test_text_folder_gives_whole_files(spark, small_tables, scratch_dir):
    files = read_table(spark, small_tables, "archive_files").where(A.file_kind(F.col("path")) == "ring").limit(4).collect()
    for i, file in enumerate(files):
        os.makedirs(f"{scratch_dir}/day{i}")
        with open(f"{scratch_dir}/day{i}/{os.path.basename(file['path'])}", "w", encoding="utf-8") as out:
            out.write(file["content"])
    found = A.read_archive_dir(spark, scratch_dir)
    assert sorted(r["content"] for r in found.collect()) == sorted(f["content"] for f in files)
    assert A.split_records(found).count() == A.split_records(spark.createDataFrame(files)).count() > 0


def test_cut_inside_a_character(spark):
    # Both bytes of the second letter follow position 1; a load that stopped between them read one letter.
    archive = spark.createDataFrame([("a/x.txt", "aéb")], "path string, content string")
    cut = archive.select(*[M.character_cut(M.content_bytes(), F.lit(pos)).alias(str(pos)) for pos in range(5)]).first()
    assert list(cut) == [0, 1, 1, 3, 4]


def test_result_block_with_a_bad_item_is_left_out(spark):
    head = "".join(f"{label}: {value};\n" for label, value in zip(T.HEADER_LABELS, [
        "Daily #1", "Daily", "2024-01-02 03:04", "9", "NL", "HE", "10", "1", "0", "1", "1", "0", "0", "0"]))
    blocks = [head + "Player: a,1,5;b,2,0;;", head + "Player: a,1,5;garbage;b,2,0;;"]
    records = spark.createDataFrame([("TH", i, t) for i, t in enumerate(blocks)], "path string, record_no int, text string")
    assert [(r["record_no"], r["player"], r["field_size"]) for r in T.tournament_results(records).orderBy("rank").collect()] == [
        (0, "a", 2), (0, "b", 2)]


def test_written_result_files_load_back(spark, small_tables, scratch_dir):
    blocks = capture.export_tournaments(spark, small_tables, f"{scratch_dir}/results")
    back = A.split_records(A.read_archive_dir(spark, f"{scratch_dir}/results")).where(F.col("kind") == "tournament")
    assert back.count() == blocks.count() > 0
    FD.write_result_files(blocks, f"{scratch_dir}/results")  # a second run adds to the same files
    again = A.read_records_dir(spark, f"{scratch_dir}/results")
    assert again.count() == 2 * blocks.count()
    assert again.select("path").distinct().count() == back.select("path").distinct().count()


def test_tournament_names_keep_colons_and_spaces(spark):
    raw = [(1, "Command=TableInfo&Type=T&Count=2&Line1=Tournament+name%3A++Sat+12%3A30+Turbo+%231+&Line2=Buy+in%3A+10%2B1")]
    packets = P.read_packets(spark.createDataFrame(raw, "seq long, payload string").withColumn("received_at", F.current_timestamp()))
    found = FD.tournament_attributes(packets).first()
    assert (found["name"], str(found["fee"])) == (" Sat 12:30 Turbo #1 ", "1.00")


# One made-up tournament of three players.
RESULTS = "".join(f"{label}: {value};\n" for label, value in zip(T.HEADER_LABELS, [
    "Daily #1", "Daily", "2024-01-02 03:04", "9", "NL", "HE", "10", "1", "0", "1", "1", "0", "0", "0"])) + "Player: ann,1,20;eve,2,0;cy,3,0;;"


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def _tables(home):
    return {name: _rows(home.read(name)) for name in ("hand_ids", "player_hands", "hourly", "entries", "players")}


def test_one_file_is_split_at_blank_lines_in_order(spark, scratch_dir):
    # Made-up records; the file is read in many small splits.
    texts = [f"Hand #{i}-1\n{'x' * (i % 50 + 1)}\nRake (0)" for i in range(3000)]
    _file(scratch_dir, "big.txt", "\n \n\n".join(texts[:1500]) + "\n\n" + "\n\n\n".join(texts[1500:]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        records = A.read_records_dir(spark, scratch_dir)
        found = {r["record_no"]: r["text"] for r in records.collect()}
        assert spark.read.text(scratch_dir, lineSep="\n\n").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == dict(enumerate(texts, 1))


def test_many_small_files_are_listed_and_read_by_few_tasks(spark, scratch_dir):
    # Made-up records, one in each file.
    for i in range(60):
        _file(f"{scratch_dir}/in", f"{i}.txt", f"Hand #{i}-1\nRake (0)")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30")  # so that Spark's own tasks take one file each
    try:
        files = A.list_dir(spark, f"{scratch_dir}/in")
        assert files.rdd.getNumPartitions() <= A.TASKS_PER_CORE * spark.sparkContext.defaultParallelism < 60
        some = files.where("path like '1%'").checkpoint()
        for most_named in (0, 100):
            found = A.read_records_dir(spark, f"{scratch_dir}/in", some, most_named).select("path", "record_no", "text").collect()
            assert {tuple(r) for r in found} == {(f"{i}.txt", 1, f"Hand #{i}-1\nRake (0)") for i in (1, *range(10, 20))}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_files_are_appended_without_side_files(spark, scratch_dir):
    rows = spark.createDataFrame([("a/b", "T #1.txt", 2, hand_text(2) + "\n"), ("a/b", "T #1.txt", 1, hand_text(1) + "\n"), ("c", "é=%.txt", 1, hand_text(3))],
                                 "folder string, file_name string, n int, value string")
    for part in (rows.where("folder = 'a/b'"), rows.where("folder = 'c'"), rows.where("folder = 'c'")):
        A.write_text_files(part, scratch_dir, ["folder", "file_name"], ["n"])
    found = A.read_records_dir(spark, scratch_dir).select("path", "record_no", F.substring("text", 1, 10)).collect()
    assert sorted(map(tuple, found)) == [("a/b/T #1.txt", 1, "Hand #1001"), ("a/b/T #1.txt", 2, "Hand #1002"),
                                         ("c/é=%.txt", 1, "Hand #1003"), ("c/é=%.txt", 2, "Hand #1003")]
    assert not [name for _, _, names in os.walk(scratch_dir) for name in names if name.startswith(".")]


@pytest.mark.parametrize("job", [capture.assemble_hands, capture.assemble_rakeless, capture.feed_coverage])
def test_packets_are_decoded_once(spark, small_tables, job):
    assert "url_decode" not in job(spark, small_tables)._jdf.queryExecution().toString()


def test_escaped_commands_are_found(spark):
    raw = spark.createDataFrame([("Command=History&Text=x",), ("%43ommand=Histor%79",), ("Command=Ping&Table=%231",)], "payload string")
    assert [r[0] for r in raw.select(P.may_be("History")).collect()] == [True, True, False]


def test_only_packets_of_listed_tables_are_written(spark, small_tables):
    listed = capture.rakeless(spark, small_tables)
    tables = capture.history_packets(spark, small_tables, listed).select(F.col("fields")["Table"]).distinct().collect()
    assert tables and {r[0] for r in tables} <= {r["table_name"] for r in listed.collect()}


def test_coverage_writes_no_packets(spark, small_tables):
    assert "Aggregate" not in capture.feed_coverage(spark, small_tables)._jdf.queryExecution().toString()


def test_fields_are_read_in_place_as_decoded_in_full(spark):
    # Made-up payloads with escaped keys, repeated keys, and values that are empty or broken.
    payloads = ["Command=History&Table=a+b%231&Text=x%C3%A9", "%43ommand=Histor%79&T%61ble=1&Text==y", "Command=History&Table=&Table=2&Text=%zz&Text=3",
                "Command=History&Tables=4&Text", "Text=5&Command=Ping&Command=History", "", None]
    raw = spark.createDataFrame(list(enumerate(payloads)), "seq long, payload string").withColumn("received_at", F.lit(0).cast("timestamp"))
    keys = ["Command", "Table", "Text"]
    decoded = P.read_packets(raw).select("seq", *[F.col("fields")[k] for k in keys])
    assert _rows(raw.where("payload != ''").select("seq", *[P.field(k).alias(f"fields[{k}]") for k in keys])) == _rows(decoded)
    assert [r["seq"] for r in P.read_packets(raw, ["History"]).orderBy("seq").collect()] == [0, 1, 2, 3]
