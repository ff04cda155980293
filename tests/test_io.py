"""Round trips and reruns of the file, lake and database jobs."""

import os


def test_customer_documents_load_typed(spark, workdir):
    import json

    from posada.streaming.customers import append_customer_documents, load_customer_documents

    # Made-up customer documents for the test.
    docs = [[{"_id": "a1", "id_cliente": 5, "nombre": "Ana", "direccion": "Calle 1", "preferencias_alimenticias": "Vegano"},
             {"_id": "a2", "id_cliente": "6", "nombre": "Luis", "preferencias_alimenticias": "Ninguna", "telefono": "0"}],
            [{"_id": "a3", "id_cliente": "x7", "nombre": None, "direccion": "Calle 3"},
             {"_id": "a1", "id_cliente": 5, "nombre": "Ana", "direccion": "Calle 1", "preferencias_alimenticias": "Vegano"}]]
    folder = os.path.join(workdir, "docs")
    os.makedirs(folder)
    for i, array in enumerate(docs):
        with open(os.path.join(folder, f"part{i}.json"), "w") as fh:
            json.dump(array, fh)
    got = sorted(map(tuple, load_customer_documents(spark, folder).collect()), key=str)
    assert got == sorted([(5, "Ana", "Calle 1", "Vegano"), (6, "Luis", None, "Ninguna"), (None, None, "Calle 3", None),
                          (5, "Ana", "Calle 1", "Vegano")], key=str)
    table = os.path.join(workdir, "customers")
    append_customer_documents(spark, folder, table)
    append_customer_documents(spark, folder, table)
    assert spark.read.parquet(table).count() == 8


def test_only_integers_are_customer_ids(spark, workdir):
    # Made-up ids; only 7 and "8" are integers that fit.
    ids = ["7", '"8"', "7.0", "true", "null", '{"a": 7}', "[7]", "1e1", '"x"', "12345678901234567890"]
    with open(os.path.join(workdir, "ids.json"), "w") as fh:
        fh.write("[" + ",".join(f'{{"id_cliente": {x}, "nombre": "{k}"}}' for k, x in enumerate(ids)) + ', {"nombre": "none"}]')
    from posada.streaming.customers import load_customer_documents

    found = {r.name: r.customer_id for r in load_customer_documents(spark, os.path.join(workdir, "ids.json")).collect()}
    assert len(found) == 11 and {k: v for k, v in found.items() if v is not None} == {"0": 7, "1": 8}
