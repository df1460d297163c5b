SELECT m.*, net_worth AS quarterly_net_worth, net_worth - monthly_net_worth AS difference,
       net_worth IS NULL AS violated
FROM quarter_end_months AS m JOIN fund_quarterly_history USING (cnpj, quarter_start)
