"""Test every source key alias and its precedence, listed independently of ``sources.fields``."""

from datetime import date, datetime

import pytest

from fundlake.functions.payload import read_fields
from fundlake.models import bronze
from fundlake.sources.fields import FIELDS_BY_TABLE
from tests.support import make_raw_frame, collect_rows, collect_values

# Each factory returns (raw value, expected parsed value) for a field's n-th key alias.
VALUE_FACTORIES_BY_TYPE = {
    "text": lambda n: (f"{n}", f"{n}"),
    "number": lambda n: (n, n),
    "date": lambda n: (f"2024-01-0{n}", date(2024, 1, n)),
    "time": lambda n: (f"2024-01-0{n}", datetime(2024, 1, n)),
    "flag": lambda n: ("off", False),
}

TIMESTAMP_KEYS = {
    "created_at": "time created_at createdAt",
    "updated_at": "time updated_at updatedAt",
}
CNPJ_KEYS = {"cnpj": "text cnpj fund_cnpj"}
TICKER_KEYS = {"ticker": "text ticker codigo_negociacao symbol"}
FILING_KEYS = {
    **CNPJ_KEYS,
    **TICKER_KEYS,
    "report_id": "text id report_id",
    "period": "date competencia reference_date data_referencia",
    "document_status": "text situacao_documento",
    "extraction_error": "text extraction_error",
}
MONTHLY_REPORT_KEYS = {
    **FILING_KEYS,
    "net_worth": """number patrimonio_liquido net_worth pl
        data.informe_mensal.resumo.patrimonio_liquido data.lista_inform.vl_patrimonio_liquido""",
    "shareholder_count": """number numero_cotistas shareholder_count cotistas
        data.informe_mensal.cotistas._total data.lista_tp_cotst.qtd_tot_cotst""",
    "share_count": """number numero_cotas share_count cotas_emitidas quantidade_cotas
        data.informe_mensal.resumo.num_cotas_emitidas data.lista_inform.nr_cot_emitidas""",
    "stated_book_value": "number valor_patrimonial_por_cota book_value_per_share vp_cota",
}
KEYS_BY_FEED = {
    "raw_funds": {
        **CNPJ_KEYS,
        **TICKER_KEYS,
        "fund_id": "text id fund_id id_fnet",
        "fund_name": "text name nome fund_name trading_name",
        "type_text": "text fund_type tipo_fundo type",
        "administrator": "text administrator administrador",
        "manager": "text manager gestor manager_name",
        "segment": "text segment segmento classification",
        "is_active": "flag is_active",
    },
    "raw_quotes": {
        **TICKER_KEYS,
        "date": "date date quote_date data_pregao data_referencia",
        "open_price": "number open open_price preco_abertura",
        "close_price": "number close close_price adj_close preco_fechamento",
        "high_price": "number high high_price preco_maximo",
        "low_price": "number low low_price preco_minimo",
        "financial_volume": "number volume financial_volume volume_financeiro",
        "trade_count": "number trades trade_count negocios",
    },
    "raw_distributions": {
        **CNPJ_KEYS,
        **TICKER_KEYS,
        "distribution_id": "text id distribution_id",
        "doc_id": "text doc_id document_id",
        "distribution_type": "text tipo distribution_type event_type",
        "trading_code": "text cod_negociacao codigo_negociacao ticker symbol",
        "base_date": "date data_base base_date data_com",
        "payment_date": "date data_pagamento payment_date",
        "amount": "number valor value amount valor_provento",
        "document_status": "text situacao_documento document_status",
        "is_active": "flag is_active",
    },
    "raw_splits": {
        **CNPJ_KEYS,
        "split_id": "text id split_id",
        "split_date": "date last_date_prior split_date data_base data_referencia",
        "stated_factor": "number split_factor factor",
        "new_quantity": "number new_quantity",
        "old_quantity": "number old_quantity",
    },
    "raw_ticker_history": {
        **CNPJ_KEYS,
        **TICKER_KEYS,
        "ticker_history_id": "text id ticker_history_id",
        "valid_from": "date valid_from start_date data_inicio",
        "valid_to": "date valid_to end_date data_fim",
    },
    "raw_fii_monthly_reports": MONTHLY_REPORT_KEYS,
    "raw_fiagro_monthly_reports": MONTHLY_REPORT_KEYS,
    "raw_fii_quarterly_reports": {
        **FILING_KEYS,
        "net_worth": "number patrimonio_liquido net_worth pl",
        "stated_ffo": "number ffo funds_from_operations resultado_recorrente",
        "stated_net_income": "number resultado net_income lucro_liquido",
    },
}
NON_RECURRING_ITEM_PATHS = """
    ativos_imobiliarios.propriedades_invest.receitas_venda
    ativos_imobiliarios.propriedades_invest.custo_propriedades_vendidas
    ativos_imobiliarios.tvm.ajuste_valor ativos_imobiliarios.tvm.resultado_venda
    ativos_imobiliarios.estoques.receitas_venda ativos_imobiliarios.estoques.custo_imov_estoque
    recursos_liquidez.ajuste_valor_aplicacoes recursos_liquidez.resultado_venda_aplicacoes"""


def build_nested_payload(values_by_path: dict) -> dict:
    payload = {}
    for path, value in values_by_path.items():
        *parents, leaf = path.split(".")
        node = payload
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return payload


@pytest.mark.parametrize("table", FIELDS_BY_TABLE)
def test_key_aliases_are_read_in_precedence_order(spark, table):
    payloads, expected = [], []
    for field, spec in (KEYS_BY_FEED[table] | TIMESTAMP_KEYS).items():
        field_type, *keys = spec.split()
        values = [
            (key, *VALUE_FACTORIES_BY_TYPE[field_type](position))
            for position, key in enumerate(keys, 1)
        ]
        for start, (_, _, parsed_value) in enumerate(values):
            payloads.append(
                build_nested_payload(
                    {key: raw_value for key, raw_value, _ in reversed(values[start:])}
                )
            )
            expected.append((field, parsed_value))
    rows = collect_rows(
        read_fields(make_raw_frame(spark, *payloads), FIELDS_BY_TABLE[table])
    )
    assert [
        (field, row[field]) for (field, _), row in zip(expected, rows, strict=True)
    ] == expected


def test_ffo_excludes_all_non_recurring_items(spark):
    line_items = {
        item: 2**index for index, item in enumerate(NON_RECURRING_ITEM_PATHS.split())
    }
    line_items["resultado_trimestral_liquido"] = 1000
    statement = {
        f"data.demonstracoes_contabil_financ.{item}.financeiro": line_items[item]
        for item in line_items
    }
    raw_df = make_raw_frame(
        spark,
        build_nested_payload(
            {"ticker": "AAAA11", "competencia": "2024-01-01", **statement}
        ),
    )
    assert collect_values(
        bronze.QUARTERLY_REPORTS.stage(raw_df), "net_income", "ffo"
    ) == [(1000, 745)]
