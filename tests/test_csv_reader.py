"""Reading a delivered modelling CSV: quoting, tokens, declared types."""

from toxlake.plans.modelling_table import read_delivered_csv


def test_tokens_and_types(tmp_path):
    # Made-up rows for the test: quoted commas, every missing-value token, a bad number.
    text = (
        "row_id,source,smiles,exp_animal,route,ld50,mol_wt\n"
        '1,src,"C(=O)O, salt",rat,oral,12.5,46.03\n'
        "2,NA,N/A,NaN,nan,NaN,null\n"
        "3,NULL,None,,mouse,abc,1e3\n"
    )
    path = tmp_path / "delivered.csv"
    path.write_text(text)
    from toxlake.session import build_session
    spark = build_session(master="local[2]", shuffle_partitions=4)
    rows = sorted(tuple(r) for r in read_delivered_csv(spark, str(path)).collect())
    assert rows == [
        (1, "src", "C(=O)O, salt", "rat", "oral", 12.5, 46.03),
        (2, None, None, None, None, None, None),
        (3, None, None, None, "mouse", None, 1000.0),
    ]
