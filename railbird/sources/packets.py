"""The recorded site feed: decoding packets and unpivoting their numbered keys.

A raw packet is ``(seq, received_at, payload)`` where the payload is
URL-encoded ``key=value`` pairs joined by ``&``. Decoding happens entirely in
built-in expressions; a repeated ``seq`` is a re-delivery of the same packet.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.functions.columns import settle

# A numbered key: a letter prefix and a positive decimal index (ID1, Player3, LI1234).
NUMBERED_KEY = r"^([A-Za-z]+)([1-9][0-9]*)$"


def decode_pairs(payload: Column) -> Column:
    """(key, position, value) of the kept pairs of a payload, sorted by key then
    position. '+' is a space and %XX a byte (UTF-8); pairs without '=', with an
    empty value or with a broken escape are dropped."""
    raw = F.filter(F.split(payload, "&"), lambda p: p.contains("="))
    pairs = F.transform(raw, lambda p, i: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
        i.alias("i"),
        F.try_url_decode(F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v")))
    ok = F.filter(pairs, lambda p: p["k"].isNotNull() & (p["k"] != "")
                  & p["v"].isNotNull() & (p["v"] != ""))
    return F.sort_array(ok)


def first_of_each_key(sorted_pairs: str) -> Column:
    """From a column of pairs sorted by key then position, the first pair per key.
    Takes a column name so neighbours are read from the stored array, not re-derived."""
    arr = F.col(sorted_pairs)
    return F.filter(arr, lambda p, j: (j == 0) | (F.get(arr, j - 1)["k"] != p["k"]))


def field(key: str) -> Column:
    """One field of a raw ``payload``, as :func:`read_packets` has it in its map; ``key`` consists of letters.

    Read in place, without decoding the other pairs. Only payloads that may
    have an escaped letter in a key (codes 40 to 7F), or an empty or broken
    first value, are decoded in full.
    """
    payload = F.col("payload")
    plain_keys = ~payload.rlike("%[4-7][^&]*=")
    pairs = F.concat(F.lit("&"), payload)
    value = F.substring_index(F.split_part(pairs, F.lit(f"&{key}="), F.lit(2)), "&", 1)
    decoded = F.get(F.filter(decode_pairs(payload), lambda p: p["k"] == key), 0)["v"]
    return (F.when(plain_keys & ~pairs.contains(f"&{key}="), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.when(plain_keys, F.try_url_decode(F.nullif(value, F.lit("")))), decoded)))


def may_be(command: str) -> Column:
    """False for raw packets that can't hold this command, told without decoding them.

    The codes of letters start at 40 (hex), so a command written with escapes has one that doesn't start with 0 to 3.
    """
    return F.col("payload").contains(f"Command={command}") | F.col("payload").rlike("%[^0-3]")


def of_commands(raw: DataFrame, commands: list[str]) -> DataFrame:
    """The raw packets with one of these commands."""
    return raw.where(reduce(or_, map(may_be, commands)) & field("Command").isin(commands))


def history_packets(raw: DataFrame) -> DataFrame:
    """History packets as :func:`read_packets` gives them, with the fields Table and Text only; re-deliveries are kept."""
    fields = F.create_map(F.lit("Table"), field("Table"), F.lit("Text"), field("Text"))
    return of_commands(raw, ["History"]).select("seq", "received_at", F.lit("History").alias("command"), fields.alias("fields"))


def read_packets(raw: DataFrame, commands: list[str] | None = None) -> DataFrame:
    """Typed packets: one row per distinct seq with a non-empty payload, the command
    and a map of all kept pairs (Command included); a repeated key keeps its first value.
    With ``commands``, others are left out before they are decoded."""
    if commands:
        raw = of_commands(raw, commands)
    distinct = raw.where(F.col("payload").isNotNull() & (F.col("payload") != "")).dropDuplicates(["seq"])
    sorted_pairs = settle(distinct.select("seq", "received_at", decode_pairs(F.col("payload")).alias("_p")))
    kept = sorted_pairs.select("seq", "received_at", first_of_each_key("_p").alias("_p"))
    fields = F.map_from_entries(F.transform("_p", lambda p: F.struct(p["k"], p["v"])))
    out = settle(kept.select("seq", "received_at", fields.alias("fields")))
    return out.select("seq", "received_at", F.col("fields")["Command"].alias("command"), "fields")


def packet_rows(packets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (seq, index) of the numbered keys of every packet; ``item`` maps
    each key prefix of that index to its value (ID1 and Players1 give one item).

    The entries are exploded in place (no shuffle) and regrouped by (seq, idx).
    Grouping, rather than array lambdas over the packet, keeps the work linear in
    the number of keys: standings packets carry thousands of them. ``keep`` names
    further packet columns to carry along.
    """
    entries = packets.select("seq", "command", *keep, F.explode(F.map_entries("fields")).alias("e"))
    numbered = entries.where(F.col("e.key").rlike(NUMBERED_KEY)).select(
        "seq", "command", *keep,
        F.regexp_extract("e.key", NUMBERED_KEY, 2).cast("bigint").alias("idx"),
        F.struct(F.regexp_extract("e.key", NUMBERED_KEY, 1).alias("prefix"),
                 F.col("e.value").alias("value")).alias("kv"))
    return (numbered.groupBy("seq", "command", *keep, "idx")
            .agg(F.map_from_entries(F.collect_list("kv")).alias("item")))
