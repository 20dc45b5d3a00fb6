"""Masked gateway logs.  All names, numbers and keys in the messages are made up for the test."""

from __future__ import annotations

import pytest
from conftest import rows_of

from ordermill.operators.masking import keyed_alias, mask_members
from ordermill.plans import sink_jobs

CASES = [
    ('{"name":"Ann","num":2}', '{"name":"***","num":2}'),
    ('{"name" :\t"", "names":"x"}', '{"name" :\t"***", "names":"x"}'),
    (r'{"name":"a \"b\" c","phone":5551234}', '{"name":"***","phone":***}'),
    (r'"{\"phone\":\"555\",\"id\":\"7\"}"', r'"{\"phone\":\"***\",\"id\":\"7\"}"'),
    (r'"{\"name\":\"say \\\"hi\\\"\"}"', r'"{\"name\":\"***\"}"'),
    ("data=%7B%22phone%22%3a%20%22555%22%2C%22id%22%3A%227%22", "data=%7B%22phone%22%3a%20%22***%22%2C%22id%22%3A%227%22"),
    ("%22phone%22:%22a%5C%22b%22", "%22phone%22:%22***%22"),
    ('{"name":"cut sho', '{"name":"***'),
    ('{"phone":-1.5e3,"name":null,"Name":"B"}', '{"phone":***,"name":null,"Name":"B"}'),
    ("no members", "no members"),
    (None, None),
]


def test_values_are_masked_in_every_spelling(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(CASES)], "i int, msg string")
    got = dict(df.select("i", mask_members(df.msg, ["name", "phone"])).collect())
    assert [got[i] for i in range(len(CASES))] == [b for _, b in CASES]


def test_alias_depends_on_value_and_secret(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), ("10.0.0.2",), ("",), (None,)], "ip string")
    one, other = ([r[0] for r in df.select(keyed_alias(df.ip, s)).collect()] for s in ("one", "two"))
    assert one[0] == one[1] != one[2] and one[3:] == ["", None]
    assert not set(one[:3]) & set(other[:3])


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_masked_log_differs_in_two_fields_only(spark, data_dir, table):
    masked = sink_jobs.gateway_log_masked(spark, f"{data_dir}/{table}", "secret")
    landed = sink_jobs.gateway_log_landing(spark, f"{data_dir}/{table}")
    same = [c for c in landed.columns if c not in ("msg", "client_ip")]
    assert masked.columns == [{"client_ip": "client"}.get(c, c) for c in landed.columns]
    assert rows_of(masked, same) == rows_of(landed, same)
    assert masked.select("client").distinct().count() == landed.select("client_ip").distinct().count()
    assert masked.where(r"""msg rlike '"(accessKey|sign)" *: *"[^*"]'""").isEmpty()
