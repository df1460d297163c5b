"""Mappings from each field to the payload keys used by source systems, in order of precedence."""

from fundlake.functions.payload import (
    date,
    digits,
    first_number,
    flag,
    number,
    text,
    time,
    upper_text,
)

_CNPJ = digits("cnpj", "fund_cnpj")
_TICKER = upper_text("ticker", "codigo_negociacao", "symbol")
SOURCE_TIMESTAMPS = {
    "created_at": time("created_at", "createdAt"),
    "updated_at": time("updated_at", "updatedAt"),
}

FUNDS = {
    "fund_id": text("id", "fund_id", "id_fnet"),
    "cnpj": _CNPJ,
    "ticker": _TICKER,
    "fund_name": text("name", "nome", "fund_name", "trading_name"),
    "type_text": text("fund_type", "tipo_fundo", "type"),
    "administrator": text("administrator", "administrador"),
    "manager": text("manager", "gestor", "manager_name"),
    "segment": text("segment", "segmento", "classification"),
    "is_active": flag("is_active"),
    **SOURCE_TIMESTAMPS,
}

QUOTES = {
    "ticker": _TICKER,
    "date": date("date", "quote_date", "data_pregao", "data_referencia"),
    "open_price": number("open", "open_price", "preco_abertura"),
    "high_price": number("high", "high_price", "preco_maximo"),
    "low_price": number("low", "low_price", "preco_minimo"),
    "close_price": number("close", "close_price", "adj_close", "preco_fechamento"),
    "financial_volume": number("volume", "financial_volume", "volume_financeiro"),
    "trade_count": number("trades", "trade_count", "negocios"),
    **SOURCE_TIMESTAMPS,
}

DISTRIBUTIONS = {
    "distribution_id": text("id", "distribution_id"),
    "doc_id": text("doc_id", "document_id"),
    "cnpj": _CNPJ,
    "ticker": _TICKER,
    "trading_code": upper_text(
        "cod_negociacao", "codigo_negociacao", "ticker", "symbol"
    ),
    "base_date": date("data_base", "base_date", "data_com"),
    "payment_date": date("data_pagamento", "payment_date"),
    "amount": number("valor", "value", "amount", "valor_provento"),
    "distribution_type": text("tipo", "distribution_type", "event_type"),
    "document_status": text("situacao_documento", "document_status"),
    "is_active": flag("is_active"),
    **SOURCE_TIMESTAMPS,
}

SPLITS = {
    "split_id": text("id", "split_id"),
    "cnpj": _CNPJ,
    "split_date": date("last_date_prior", "split_date", "data_base", "data_referencia"),
    "stated_factor": first_number("split_factor", "factor"),
    "new_quantity": number("new_quantity"),
    "old_quantity": number("old_quantity"),
    **SOURCE_TIMESTAMPS,
}

TICKER_HISTORY = {
    "ticker_history_id": text("id", "ticker_history_id"),
    "cnpj": _CNPJ,
    "ticker": _TICKER,
    "valid_from": date("valid_from", "start_date", "data_inicio"),
    "valid_to": date("valid_to", "end_date", "data_fim"),
    **SOURCE_TIMESTAMPS,
}

_FILING_FIELDS = {
    "report_id": text("id", "report_id"),
    "cnpj": _CNPJ,
    "ticker": _TICKER,
    "period": date("competencia", "reference_date", "data_referencia"),
    "document_status": text("situacao_documento"),
    "extraction_error": text("extraction_error"),
    **SOURCE_TIMESTAMPS,
}

MONTHLY_REPORTS = {
    **_FILING_FIELDS,
    "net_worth": number(
        "patrimonio_liquido",
        "net_worth",
        "pl",
        "data.informe_mensal.resumo.patrimonio_liquido",
        "data.lista_inform.vl_patrimonio_liquido",
    ),
    "shareholder_count": number(
        "numero_cotistas",
        "shareholder_count",
        "cotistas",
        "data.informe_mensal.cotistas._total",
        "data.lista_tp_cotst.qtd_tot_cotst",
    ),
    "share_count": number(
        "numero_cotas",
        "share_count",
        "cotas_emitidas",
        "quantidade_cotas",
        "data.informe_mensal.resumo.num_cotas_emitidas",
        "data.lista_inform.nr_cot_emitidas",
    ),
    "stated_book_value": number(
        "valor_patrimonial_por_cota", "book_value_per_share", "vp_cota"
    ),
}

# JSON path template for the cash amount of a line item in the quarterly income statement.
_STATEMENT_LINE = "data.demonstracoes_contabil_financ.{}.financeiro"

# Non-recurring income statement line items, which are excluded from funds from operations (FFO).
ONE_OFF_ITEMS = {
    "property_sales": "ativos_imobiliarios.propriedades_invest.receitas_venda",
    "property_sale_costs": "ativos_imobiliarios.propriedades_invest.custo_propriedades_vendidas",
    "security_revaluation": "ativos_imobiliarios.tvm.ajuste_valor",
    "security_sales": "ativos_imobiliarios.tvm.resultado_venda",
    "inventory_sales": "ativos_imobiliarios.estoques.receitas_venda",
    "inventory_sale_costs": "ativos_imobiliarios.estoques.custo_imov_estoque",
    "liquidity_revaluation": "recursos_liquidez.ajuste_valor_aplicacoes",
    "liquidity_sales": "recursos_liquidez.resultado_venda_aplicacoes",
}

QUARTERLY_REPORTS = {
    **_FILING_FIELDS,
    "net_worth": number("patrimonio_liquido", "net_worth", "pl"),
    "stated_ffo": number("ffo", "funds_from_operations", "resultado_recorrente"),
    "stated_net_income": number("resultado", "net_income", "lucro_liquido"),
    "net_result": number(_STATEMENT_LINE.format("resultado_trimestral_liquido")),
    **{
        item: number(_STATEMENT_LINE.format(path))
        for item, path in ONE_OFF_ITEMS.items()
    },
}

FIELDS_BY_TABLE = {
    "raw_funds": FUNDS,
    "raw_quotes": QUOTES,
    "raw_distributions": DISTRIBUTIONS,
    "raw_splits": SPLITS,
    "raw_ticker_history": TICKER_HISTORY,
    "raw_fii_monthly_reports": MONTHLY_REPORTS,
    "raw_fiagro_monthly_reports": MONTHLY_REPORTS,
    "raw_fii_quarterly_reports": QUARTERLY_REPORTS,
}
