(sign(ms) * ((abs(ms)::HUGEINT + 18000) // 36000))::DECIMAL(30, 0) * 0.01::DECIMAL(8, 2)
