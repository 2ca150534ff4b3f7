-- uses: demand_history
PIVOT (
    SELECT day_of_week AS pickup_dow, strftime(pickup_hour, '%a') AS day_name, printf('h%02d', "hour") AS slot, demand
    FROM demand_history
)
ON slot IN ('h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
            'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23')
USING avg(demand)
