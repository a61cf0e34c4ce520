from cardsift.functions.rules import transaction_rules
from cardsift.plans.monitoring import record_late_label_metrics
from cardsift.sources.layers import read_layer
from cardsift.sources.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.datasets import day, make_txn, make_txn_df


def test_labels_chargebacks_and_voids_affect_metrics_from_their_batch_date(
    spark, folder
):
    def record_metrics(*versions):
        feed = [
            make_txn(txn_id, batch_date=day(offset), fraud_class=label, amount=amount)
            for txn_id, offset, label, amount in versions
        ]
        return record_late_label_metrics(
            scores_df, make_txn_df(spark, feed), folder, transaction_rules()
        )

    score_rows = [(1, 0.9, 1), (2, 0.7, 1), (3, 0.2, 0), (4, None, None)]
    scores_df = create_literal_df(
        spark, score_rows, "txn_id long, probability_one double, prediction int"
    )
    initial_versions = [
        (99, 0, 1, 5.0),
        (4, 0, 1, 5.0),
        (1, 1, 0, 5.0),
        (1, 1, 0, 5.0),
        (3, 1, 1, 5.0),
    ]
    assert record_metrics() == 0 and record_metrics(*initial_versions) == 2
    assert (
        record_metrics(
            *initial_versions, (2, 1, 0, 5.0), (1, 2, 1, 5.0), (3, 3, 1, -5.0)
        )
        == 2
    )
    assert_same_rows(
        read_layer(spark, folder),
        [
            (day(0), 0, 3, 0, 0, 0, 0.0, 0.0, None),
            (day(1), 2, 1, 1, 0, 1, 0.0, 0.0, 0.0),
            (day(2), 3, 0, 2, 1, 1, 0.5, 0.5, 0.5),
            (day(3), 2, 1, 1, 1, 1, 0.5, 1.0, 1.0),
        ],
    )
