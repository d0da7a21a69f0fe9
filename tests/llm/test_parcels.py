"""Test message routing and array serialization round trips, with and without compression."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from sortroom.llm import parcels


def make_inbox(messages, address):
    return parcels.Inbox(messages.filter(pc.field("address") == address))


@pytest.mark.parametrize("size", [6, 5000])
def test_request_response_round_trip_preserves_arrays(size):
    rng = np.random.default_rng(size)
    addresses = rng.permutation(size) % 3
    arrays = [
        pa.array([f"wörd{i}".encode() * (i % 3) for i in range(size)]),
        rng.integers(1 << 63, size=size),
        np.sort(rng.integers(1 << 40, size=size)),
        np.zeros(size, np.int64),
        rng.random(size).astype(np.float32),
    ]
    requests = parcels.with_sender(7, [parcels.deal("question", addresses, *arrays)])

    def echo(inbox):
        senders, _ = inbox.questions("question")
        response = parcels.deal(
            "answer", senders, *inbox.joined("question", len(arrays))
        )
        return parcels.with_sender(inbox.address, [response])

    responses = pa.concat_tables(
        echo(make_inbox(requests, address)) for address in (2, 0, 1)
    )
    echoed_arrays = make_inbox(responses, 7).answers("answer", len(arrays), addresses)
    assert [echoed.tolist() for echoed in echoed_arrays] == [
        array.tolist() for array in arrays
    ]


def test_relay_routing_delivers_same_values_in_fewer_messages(spark):
    n_shards = 144
    addresses = np.tile(np.arange(n_shards), 2)

    def exchange_messages(router):
        outgoing = (
            parcels.with_sender(
                sender, [router.deal("n", addresses, sender + np.arange(2 * n_shards))]
            )
            for sender in range(n_shards)
        )
        messages_df = spark.createDataFrame(
            pa.concat_tables(outgoing), parcels.SCHEMA
        ).coalesce(2)
        relayed_df = router.relayed(messages_df)

        def read_inbox(inbox):
            senders, values = inbox.questions("n")
            return pa.table(
                {"address": [inbox.address], "senders": [senders], "values": [values]}
            )

        schema = "address long, senders array<long>, values array<long>"
        inboxes = sorted(router.receive(read_inbox, schema, relayed_df).collect())
        return inboxes, max(messages_df.count(), relayed_df.count())

    direct, n_direct = exchange_messages(
        parcels.MessageRouter(n_shards, max_direct=n_shards)
    )
    relayed, n_relayed = exchange_messages(
        parcels.MessageRouter(n_shards, max_direct=10)
    )
    assert relayed == direct and len(direct) == n_shards
    assert n_direct == n_shards**2 and n_relayed <= n_shards**1.5
